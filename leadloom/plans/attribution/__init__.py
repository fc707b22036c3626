"""Track phones from assignment to order: conversion lag, order attribution and campaign reach."""
