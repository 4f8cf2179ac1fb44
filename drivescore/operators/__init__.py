"""DataFrame -> DataFrame building blocks of the feature and report jobs."""
