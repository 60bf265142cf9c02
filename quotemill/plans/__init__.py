"""End-to-end batch jobs that read an input folder or table and write the output."""
