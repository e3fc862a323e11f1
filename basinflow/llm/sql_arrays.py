"""Spark SQL expression builders for array operations within a row."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Bind names to SQL expressions in `body`. Each binding is evaluated once and may reference earlier ones.

    Spark does not eliminate common subexpressions inside `transform` or `filter` lambdas.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, combine: str) -> str:
    """Build an inclusive prefix scan of an array. The `combine` template merges an `earlier` and a `later` total.

    Each pass doubles the stride (Hillis and Steele, 1986). Appending totals one at a time would be quadratic.
    """
    earlier = "totals[place - shiftleft(1, pass)]"
    total = f"if(place < shiftleft(1, pass), total, {combine.format(earlier=earlier, later='total')})"
    passes = "sequence(0, length(bin(size(terms))) - 1)"
    scan_step = f"(totals, pass) -> transform(totals, (total, place) -> {total})"
    return let(f"aggregate({passes}, terms, {scan_step})", terms=array_expr)
