"""Multi-job pipelines that can be interrupted at any point and resumed.

Each output table is published with a label derived from the run's input files. A run skips tables
that already have its label, so it resumes on unchanged input and starts over on new input.
"""
