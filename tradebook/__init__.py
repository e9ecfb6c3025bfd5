"""tradebook: a Spark ledger and trade journal for brokerage transaction exports."""

__version__ = "0.1.0"
