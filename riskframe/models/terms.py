"""Terms: the imputed, standardized and one-hot encoded inputs of a model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from riskframe.roles import CODE, NUMERIC, TEXT, Features

INDICATOR = "indicator"
TERM_KINDS = (NUMERIC, INDICATOR, TEXT, CODE)


class Term(NamedTuple):
    """A model input and its raw source column; fields that do not apply are None.

    * numeric: ``(value - center) / scale``, with missing values imputed as ``fill``;
    * indicator: the same scaling, applied to a flag that is 1 where the value is missing;
    * text: 1 if the value equals ``category``, else 0;
    * code: 1 if the value (``fill`` if missing) equals ``code``, else 0. ``code`` and ``fill`` are
      stored as integers when a double cannot represent them exactly.
    """

    transformed_feature: str
    raw_feature: str
    kind: str
    category: str | None = None
    code: float | int | None = None
    fill: float | int | None = None
    center: float | None = None
    scale: float | None = None

    def with_whole_codes(self, code: int | None, fill: int | None) -> Term:
        """Return a copy with ``code`` and ``fill`` restored to exact int64 values if rounded."""

        def restore(rounded: float | None, exact: int | None) -> float | int | None:
            return (
                exact
                if exact is not None and float(exact) == rounded != exact
                else rounded
            )

        return self._replace(
            code=restore(self.code, code), fill=restore(self.fill, fill)
        )


def get_features_from_terms(terms: Sequence[Term]) -> Features:
    """Return the raw source columns of ``terms``, in order of first use."""
    return Features(
        {
            term.raw_feature: NUMERIC if term.kind == INDICATOR else term.kind
            for term in terms
        }
    )
