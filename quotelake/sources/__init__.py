"""sources of quotelake."""
