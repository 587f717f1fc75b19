"""Jobs that modify warehouse tables or write files.

Each job processes requests as a batch rather than as individual database calls, applies its changes
in a single commit, quarantines rejected rows in a `rejected_...` table, and returns a report.
"""
