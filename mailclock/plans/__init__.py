"""End-to-end jobs that read a source, run the operators and publish tables to an output directory."""
