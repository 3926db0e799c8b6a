"""presets of quotelake."""
