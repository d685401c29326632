"""Readers: FASTQ text, InterProScan TSV, packed digit images, timing CSV, generated data."""
