"""Models trained on trip facts: tariffs, durations, tips, demand, zone clusters and anomalies."""
