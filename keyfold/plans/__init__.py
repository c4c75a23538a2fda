"""The applications as Spark jobs: word count, favourite colour, bank
balance, transaction statistics, page views and topic audits."""
