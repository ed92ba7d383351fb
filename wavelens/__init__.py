"""wavelens: weighted, multi-year survey analysis on Spark.

The library turns a raw survey archive (a catalogue of yearly questionnaire
files, a codebook that maps each file's local column names to stable item
numbers, and a long extract of every file's cells) into one harmonised
respondent table, recodes answers into categories, and estimates weighted
agreement shares with design-based 95% confidence intervals for any
subgroup.  Every step is a DataFrame operator, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Packages:

* ``sources``   - readers and writers: archive tables, file manifest, raw
  cells, Stata files, report CSV files.
* ``functions`` - column expressions: code sets, recodes, name helpers,
  the Student t quantile.
* ``operators`` - DataFrame operators: codebook resolution, harmonisation,
  the survey design and ratio estimator, reshaping, chart series, data
  quality checks.
* ``plans``     - whole jobs built from the operators: loading respondents,
  the eleven trend reports, chart facts, release merges.
* ``streaming`` - Structured Streaming jobs over arriving extract rows.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
