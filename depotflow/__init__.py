"""depotflow: reporting jobs for a food-supply business that delivers to franchise stores.

The library turns delivery, return, stock-movement, receivables-ledger, order and
timesheet tables into reporting tables (item profit, stock positions, receivable
balances, costed shipments, labour cost, priced order sheets) and data-quality
reports.  Every job is a Spark DataFrame plan; see ``depotflow.jobs``.
"""

__version__ = "0.1.0"
