"""Gold layer: the star schema, current entity state and customer history, all derived from silver."""
