"""Column-level building blocks: payload parsing, bands, flags and ratios.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""
