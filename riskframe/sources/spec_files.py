"""Load model specifications from YAML or JSON files stored alongside the application."""

from __future__ import annotations

import json
from pathlib import Path

from riskframe.models.specs import ModelSpec

try:
    import yaml
except ImportError:
    yaml = None


def read_specs(folder: str | Path) -> list[ModelSpec]:
    """Read one spec per ``.yaml``, ``.yml`` or ``.json`` file in ``folder``, in file name order."""
    specs = []
    for path in sorted(Path(folder).iterdir()):
        if path.suffix not in (".yaml", ".yml", ".json"):
            continue
        if path.suffix != ".json" and yaml is None:
            raise ImportError(f"Reading {path.name} needs PyYAML")
        parse = json.loads if path.suffix == ".json" else yaml.safe_load
        specs.append(ModelSpec.from_mapping(parse(path.read_text(encoding="utf-8"))))
    return specs
