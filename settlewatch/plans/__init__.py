"""Job orchestration: which steps run, in what order, and what they write to the warehouse."""
