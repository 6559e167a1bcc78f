"""Job-market analytics over silver posts, gold rows and raw hits."""
