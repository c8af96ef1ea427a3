"""Corporate-bond trade report cleaning on Spark.

Turns raw dealer trade reports into reconciled transactions and daily bond prices: cancels,
corrections and reversals applied, wash trades and interdealer double reports removed, bad
prices screened, and volume-weighted daily panels built.
"""

__version__ = "0.1.0"
