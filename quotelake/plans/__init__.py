"""plans of quotelake."""
