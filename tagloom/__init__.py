"""Video metadata and tag analytics on Apache Spark.

``functions``  column expressions: durations, counters, tag words, stems, JSON documents
``scaling``    utilities for handling data skew and executor loss
``sources``    explicit schemas, readers and writers
``operators``  reusable DataFrame transformations
``jobs``       batch stages that persist their output: raw data, the lake, reports
``streaming``  streaming equivalents of the batch jobs
``plans``      predefined queries over a directory of input tables
"""

__version__ = "0.1.0"
