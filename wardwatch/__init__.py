"""Clinical risk analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function over tables of patient
readings: validation and imputation of vitals, MLlib ensembles that score four
diseases, rule bands, trend-aware alerts with acknowledgement and escalation,
ICU demand forecasts, ward outbreak surveillance and data-quality reports.
Operators handle every tenant and patient at once and never read the clock:
time windows take an explicit ``as_of``.
"""

__version__ = "0.1.0"
