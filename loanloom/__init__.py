"""Monthly bronze, silver and gold tables for a lender, and the reports and models built on them."""

__version__ = "0.1.0"
