"""Plain SQL statements of what some jobs return, over the input tables as
views named after them. They are written independently of the Spark plans
(self-joins where the jobs use running sums) and serve to check them."""

from __future__ import annotations

import re
from importlib import resources


def statements() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file of this package.

    ``{{name}}`` in a statement stands for the statement of that name.
    """
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return {name: re.sub(r"\{\{(\w+)\}\}", lambda m: f"({out[m[1]]}\n)", text) for name, text in out.items()}
