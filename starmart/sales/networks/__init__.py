"""Graph analysis of regions, dealers and branches: hierarchies, takeovers and entity resolution."""
