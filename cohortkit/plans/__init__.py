"""The named reports and jobs, each a function of (spark, folder of input tables) returning a DataFrame."""
