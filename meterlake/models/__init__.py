"""Models for fares, durations, tips, demand and anomaly detection.

Training reduces trips to aggregates whose size does not scale with the trip count, then fits on those aggregates.
Trained models are saved to a directory and loaded from it for scoring.
"""
