"""Query plans: named jobs that read a data folder and return a DataFrame.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with their declared schemas and returns a lazy DataFrame.
Where a job needs a scalar first (a fence, a count), it computes it with one
small aggregate; nothing row-sized goes through the driver.
"""
