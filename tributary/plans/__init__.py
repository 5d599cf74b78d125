"""The jobs, by family. Each job takes (spark, folder of input tables) and returns a DataFrame."""
