"""Reading the model tables and raw intake files."""
