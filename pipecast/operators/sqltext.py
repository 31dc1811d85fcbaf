"""Helpers that write DuckDB SQL text for the reference queries beside each operator module.

The reference queries restate what each model returns in plain SQL over the source
tables, so tests can compare the Spark plans with an independent engine.
"""

from __future__ import annotations


def exact_quotient_sql(a: str, b: str) -> str:
    """DuckDB text for a / b rounded half away from zero to 9 places, via HUGEINT."""
    big_a = f"CAST(abs({a}) * 1000000000 AS HUGEINT)"
    big_b = f"CAST(abs({b}) * 1000000000 AS HUGEINT)"
    q = f"(({big_a} * 2000000000 + {big_b}) // ({big_b} * 2))"
    text = (
        f"CAST(CAST({q} // 1000000000 AS VARCHAR) || '.' || "
        f"lpad(CAST({q} % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9))"
    )
    return f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -{text} ELSE {text} END)"


def with_ctes(*ctes: tuple[str, str], body: str) -> str:
    """``WITH name AS (sql), ... body``."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"
