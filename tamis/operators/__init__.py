"""DataFrame -> DataFrame operators: cleaning, typing, repair, label matching, profiling, exploration."""
