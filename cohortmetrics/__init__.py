"""Daily cohort reports from change-data-capture logs, on Spark.

Subpackages:

* ``functions`` — Column expressions (labels, calendars, percentages, pricing);
* ``sources`` — typed readers for the change logs and the stored report;
* ``operators`` — current state, cohort rows, daily measures, diagnostics;
* ``plans`` — published rows, report table upserts and exports, runnable jobs;
* ``streaming`` — change streams folded into state, streaming report refresh.
"""
