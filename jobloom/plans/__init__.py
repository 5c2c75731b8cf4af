"""End-to-end batch jobs that read input paths, run the operators and write the outputs."""
