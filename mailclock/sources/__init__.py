"""Reading the campaign tables and publishing results."""
