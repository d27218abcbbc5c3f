"""Column expressions for parsing office data. All of them run in the JVM and never fail on dirty input.

The cell parsers (``clean_cell`` and the ``parse_`` functions) take a column name or a SQL expression. They are
applied to dozens of columns at a time, and building them as SQL costs one JVM call instead of one per operator.
"""
