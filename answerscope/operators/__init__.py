"""DataFrame-to-DataFrame building blocks shared by batch and streaming jobs.

Vocabulary tokens and rankings, distributed row numbering, ordered scans over
topic partitions, message decoding and quarantine, routing rules, question
admission, the state of open requests, and model inference.
"""
