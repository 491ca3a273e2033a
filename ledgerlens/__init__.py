"""ledgerlens: Spark jobs for a sales warehouse and for loan applications with JSON claim histories.

Sub-packages:

* ``functions`` -- Column -> Column building blocks (date and JSON parsing, credit features).
* ``operators`` -- DataFrame -> DataFrame operators (sales reports, data quality, profiling,
  key assignment, table generators).
* ``sources`` -- readers and writers (raw tables, application CSV files, the warehouse tables).
* ``plans`` -- end-to-end jobs taking ``(spark, data_dir)``: each reads the raw tables and
  returns the result of one report or load.
* ``streaming`` -- Structured Streaming versions of the sales report, the partitioned load and
  the application scoring job.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
