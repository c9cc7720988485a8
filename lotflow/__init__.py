"""lotflow: Spark-native analytics for perishable goods moving factory -> dealer -> retailer.

Every operator is a DataFrame -> DataFrame transformation that answers for all batches,
dealers and retailers at once; one entity is just a filter on the result.
"""

__version__ = "0.1.0"
