"""strandline: Spark DataFrame jobs for sequencing reads, protein annotations,
digit-image ensembles and paired timing comparisons.

Every public job takes DataFrames (or paths) and returns a lazy DataFrame, so
Catalyst plans the whole computation and nothing large passes through the
Spark driver.
"""

__version__ = "0.1.0"
