"""Data-parallel training of the photo classifier.

Running one Spark job per batch of 32 would be dominated by overhead, so the training data is partitioned into shards.
In each epoch, every shard runs AdamW on its own batches from the same initial weights, and the results are averaged.
Averaging alone divides an epoch's progress by the number of shards; momentum across epochs compensates for this
(blockwise model-update filtering: Chen and Huo, ICASSP 2016). With one shard this is identical to sequential training.
"""
