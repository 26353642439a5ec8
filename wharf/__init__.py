"""wharf: turn landing-zone CSV files into typed, verified warehouse tables with Spark.

The library discovers CSV files, detects headers, infers schemas and folder
partitions, registers catalog tables, conforms raw cells to declared types,
sets aside bad rows, fully refreshes Parquet or JDBC targets and reconciles
source counts with loaded counts.  It also carries the analytics a sales team
runs over the loaded facts (current device lines, USD revenue, data quality).

Everything runs as DataFrame / Spark SQL plans: Catalyst prunes columns and
pushes filters, aggregations combine map-side, and Python stays out of the hot
path.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
