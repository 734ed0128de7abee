"""DataFrame -> DataFrame operators over readings, meters, prices and the run ledger."""
