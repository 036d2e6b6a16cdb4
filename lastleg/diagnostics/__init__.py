"""Root-cause analysis: searches and decompositions that attribute cancellations to segments and changes over time."""
