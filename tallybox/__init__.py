"""Box-code aggregates for statistical reporting, computed with Spark.

Banks report amounts (positions) in the boxes of statistical forms. An aggregate is a named equation
over box codes; a mapping table defines the dimension values that select each box's positions.
"""

__version__ = "0.1.0"
