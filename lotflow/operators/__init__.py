"""Domain operators: DataFrame -> DataFrame transformations over conformed stages."""
