"""Column expressions.

String arguments are column names or Spark SQL expressions. Functions return either a Column, ready
for `select` or `agg`, or a SQL string for use in larger expressions. The library prefers SQL
strings internally because a whole expression takes one JVM call, whereas the Column API takes about
a dozen per operator.
"""
