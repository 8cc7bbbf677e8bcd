"""Planning models fitted on the sales history and the delivery messages."""
