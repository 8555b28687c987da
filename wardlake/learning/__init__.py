"""Machine learning models for traffic and alert data. All training and scoring runs on Spark."""
