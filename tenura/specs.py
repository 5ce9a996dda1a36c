"""Reference DuckDB SQL that defines the expected result of each query in the tests.

Each spec lives in the `sql` directory next to its query and is written for clarity rather than scale. Three template
macros keep specs short. `${name}` includes the named spec as a subquery. `${setting = 1}` is a numeric parameter with
a default, which an enclosing spec can override. `${a / b AS decimal(p,s)}` divides using integer arithmetic and
rounds once, because DuckDB uses floating-point division.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")
_SETTING = re.compile(r"\$\{(\w+) = (\d+)\}")
_QUOTIENT = re.compile(r"\$\{([^{}]+) / ([^{}]+) AS (decimal\(\d+,(\d+)\))\}")


def _rounded_quotient(match: re.Match) -> str:
    numerator, divisor = (
        f"CAST(({operand}) * 100 AS HUGEINT)" for operand in match.group(1, 2)
    )
    scale = int(match[4])
    unscaled_value = f"({numerator} * {2 * 10**scale} + sign({numerator}) * abs({divisor})) // nullif(2 * {divisor}, 0)"
    return f"CAST(CAST({unscaled_value} AS decimal(30,0)) * {10**-scale:.{scale}f} AS {match[3]})"


def _expand_includes(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    statement = _QUOTIENT.sub(_rounded_quotient, path.read_text(encoding="utf-8"))
    return _INCLUDE.sub(lambda match: f"(\n{_expand_includes(match[1])})", statement)


def load_spec(name: str) -> str:
    """Return the fully expanded SQL for the named spec, which reads from views named after the source tables."""
    settings: dict[str, str] = {}
    return _SETTING.sub(
        lambda match: settings.setdefault(match[1], match[2]), _expand_includes(name)
    )


def spec_names() -> set[str]:
    """Return the names of all specs, including those used only as subqueries."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}
