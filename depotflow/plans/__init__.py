"""Job plans: which reporting jobs run together and in what order."""
