"""pricelens: Spark jobs for raw price data landed as delimited text lines.

Car advertisement files and daily stock quote files land as lines of text;
the jobs clean them (blank and header lines, unreadable prices), compute
means and counts per make, month, ticker or file, resolve re-delivered
files and corrected quotes, and write CSV reports or Parquet tables, all as
DataFrame plans that Spark optimises and runs in parallel.
"""

__version__ = "0.1.0"
