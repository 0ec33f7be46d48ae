"""Stand-alone entry points, one module per job:

    python -m tributary.jobs.<job> --input IN --output OUT [--checkpoint CKPT]

Batch jobs read a folder of parquet tables; streaming jobs read a landing
folder where each arrival batch lands as parquet files.
"""
