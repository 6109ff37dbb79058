"""Jobs that collect, score and report on competitor reviews."""
