"""Output storage: scratch space, keyed Parquet tables and the upload file folder.

Output is committed only once a small manifest (a receipt) is written, so an interrupted run or a lost executor cannot
leave partial output that looks complete. Data written by earlier runs is never deleted.
"""
