"""The trip model as pure transformations: staging, cleaning, facts, dimensions and marts."""
