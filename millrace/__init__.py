"""millrace: bronze/silver/gold table jobs, reusable table operators and data-quality
checks for sensor, equipment and workout data, written on Spark's DataFrame API.

Subpackages:

* ``sources``   - readers, writers, the catalog and generated series (files, JDBC, views, tables).
* ``functions`` - column expressions (safe arithmetic, URL parts, hashing, dates, 1RM).
* ``operators`` - DataFrame -> DataFrame transforms (dedup, pivot, unpivot, unions, ...).
* ``checks``    - data-quality checks that return their violations as DataFrames.
* ``plans``     - the jobs and reports over the lab's tables.
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
