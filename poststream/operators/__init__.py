"""``DataFrame -> DataFrame`` building blocks; compose them with ``df.transform``."""
