"""sightline: cleaning and analysis of field-survey bird sightings on Apache Spark."""
