"""Readers of landed text files, posted JSON bodies and device captures, and writers of
collector-format day files and invoice documents."""
