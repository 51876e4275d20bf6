"""SQL forms of the Halton coordinates, used to state results in DuckDB.

``phi_b(i)`` is the integer reversal of the ``m`` base-``b`` digits of ``i``
divided by ``b**m``; (b, m) is (2, 53) for x and (3, 33) for y.
"""

from __future__ import annotations


def halton_sql(index: str, base: int) -> str:
    digits = 53 if base == 2 else 33
    terms = " + ".join(
        f"((({index}) // {base**j}::BIGINT) % {base}) * {base ** (digits - 1 - j)}::BIGINT" for j in range(digits)
    )
    return f"(({terms})::DOUBLE / {float(base**digits)!r}::DOUBLE)"


def inside_sql(x: str, y: str) -> str:
    return f"(({x} - 0.5::DOUBLE) * ({x} - 0.5::DOUBLE) + ({y} - 0.5::DOUBLE) * ({y} - 0.5::DOUBLE) <= 0.25::DOUBLE)"


def estimate_sql(n_inside: str, n_outside: str) -> str:
    return (
        f"CASE WHEN ({n_inside} + {n_outside}) = 0 THEN NULL "
        f"ELSE (4 * {n_inside})::DOUBLE / ({n_inside} + {n_outside})::DOUBLE END"
    )
