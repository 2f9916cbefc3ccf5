"""Structured Streaming versions of the loads.

Every stream reads its source with a declared schema, keeps its progress in
a checkpoint folder, and writes each micro-batch with an idempotent,
order-independent merge, so batches can arrive in any order and size and a
restart neither loses nor repeats an effect.  No watermark is set: late rows
always count.
"""
