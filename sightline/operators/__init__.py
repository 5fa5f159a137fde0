"""DataFrame operators: ``DataFrame -> DataFrame`` building blocks, independent of the survey schema."""
