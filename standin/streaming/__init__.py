"""Streaming jobs that update results as sales reports arrive.

Reports may arrive out of order and late data is never dropped, so there are no watermarks. Each
job checkpoints its progress in its workspace and can be restarted without losing or duplicating rows.
"""
