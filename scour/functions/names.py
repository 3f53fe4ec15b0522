"""Column-name standardization.

Names are schema metadata, so the rules below run in plain Python on the
driver; renaming a DataFrame is then a single positional ``toDF``.  When raw
names come from data (CSV headers), the same functions run inside Spark
tasks through ``applyInPandas`` so that there is only one definition.
"""

from __future__ import annotations

import re

INVALID_NAME = "invalid_col_name"

_NON_WORD = re.compile(r"\W+")


def standardize_name(raw: str) -> str:
    """Lower-case, turn each run of non-word characters into ``_``, strip ``_`` at the ends.

    Unicode letters, digits and existing underscores are kept; an empty result
    becomes ``invalid_col_name``.
    """
    name = _NON_WORD.sub("_", raw.lower()).strip("_")
    return name or INVALID_NAME


def resolve_names(raw_names: list[str]) -> list[str]:
    """Standardize a list of names and keep the results apart.

    A standardized name shared by several raw names goes to none of them:
    each gets ``_0``, ``_1``, ... in code-point order of the raw names (then by
    position for identical raw names).  A suffixed name that is already taken
    is skipped in favour of the next free number.  The result has one entry per
    input position and no two entries are equal.
    """
    bases = [standardize_name(r) for r in raw_names]
    members: dict[str, list[int]] = {}
    for pos, base in enumerate(bases):
        members.setdefault(base, []).append(pos)
    out: list[str | None] = [None] * len(raw_names)
    taken: set[str] = set()
    for base, positions in members.items():
        if len(positions) == 1:
            out[positions[0]] = base
            taken.add(base)
    for base in sorted(b for b, p in members.items() if len(p) > 1):
        positions = sorted(members[base], key=lambda p: (raw_names[p], p))
        n = 0
        for pos in positions:
            while f"{base}_{n}" in taken:
                n += 1
            out[pos] = f"{base}_{n}"
            taken.add(out[pos])
            n += 1
    return [o for o in out if o is not None]


def name_map(raw_names: list[str]) -> dict[str, str]:
    """Raw name to standardized name (identical raw names share one entry)."""
    return dict(zip(raw_names, resolve_names(raw_names)))
