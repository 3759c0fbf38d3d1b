"""supplyflow: Spark jobs for raw-milk collection data.

Cleanses pickups, checks the data contract, and builds supplier-risk and
fleet-efficiency marts, in batch, incrementally and as streams.
"""
