"""DataFrame -> DataFrame building blocks shared by reports and jobs."""
