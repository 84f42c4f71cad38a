"""Number formatting.

Doubles are rendered in Java's ``Double.toString`` form -- ``3.0``, ``1.0E7``, ``1.0E-4``,
``NaN``, ``Infinity`` -- which is also what Spark's own string cast of a DOUBLE produces, so
the formatting stays a built-in JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column


def java_double_text(value: Column) -> Column:
    """``value`` (DOUBLE) as Java's double text: shortest round-trip digits, at least one
    fractional digit, E-notation below 0.001 and from 10^7 up."""
    return value.cast("double").cast("string")
